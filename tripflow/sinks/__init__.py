"""Writers and load strategies for catalog tables, directories and relational databases."""
