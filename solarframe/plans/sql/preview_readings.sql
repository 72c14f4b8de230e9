SELECT "timestamp", month, ghi, dni, dhi, temperature, relative_humidity FROM prepared
ORDER BY "timestamp" NULLS FIRST, month NULLS FIRST, ghi NULLS FIRST, dni NULLS FIRST, dhi NULLS FIRST,
         temperature NULLS FIRST, relative_humidity NULLS FIRST
LIMIT 5
