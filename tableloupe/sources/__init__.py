"""File listing, reading, type inference and auditing for folders of CSV files."""
