SELECT * FROM daytime
