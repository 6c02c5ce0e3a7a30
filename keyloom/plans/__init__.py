"""Job composition from a source, map, combine and reduce rules, and a sink."""
