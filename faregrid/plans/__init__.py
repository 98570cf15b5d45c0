"""Jobs: each reads the input tables from a folder and returns (and, where stated, stores) its result."""
