"""Reading and writing: typed table scans, appends, landed pages, HTML rows."""
