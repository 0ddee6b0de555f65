"""Raw source schemas, readers and table writers."""
