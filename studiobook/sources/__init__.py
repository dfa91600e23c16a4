"""Reading and writing the studio's tables, CSV exports and workbooks."""
