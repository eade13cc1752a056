"""Reports over name tables, each a plain DataFrame -> DataFrame function."""
