"""Writers for text files, CSV files and catalog tables. Each documents its behavior on rerun."""
