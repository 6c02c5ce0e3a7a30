"""Sources and sinks for entries: keyed tables, text folders and the ``keyloom`` format."""
