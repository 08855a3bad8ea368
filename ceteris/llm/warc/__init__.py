"""Write web archives (WARC 1.1, ISO 28500), read their records and assemble captures."""
