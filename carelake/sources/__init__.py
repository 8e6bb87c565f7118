"""Raw table schemas, landed-file parsing, loaders and writers."""
