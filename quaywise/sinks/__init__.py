"""Writers: catalog tables with safe replacement, and delimited text files."""
