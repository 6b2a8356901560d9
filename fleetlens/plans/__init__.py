"""The installer's modes composed from several operators, over the whole fleet."""
