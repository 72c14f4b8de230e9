"""Jobs: operators wired to tables, the silver layer and reports."""
