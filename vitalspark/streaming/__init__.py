"""Tables that are updated incrementally from streams of raw data, handling late and duplicate rows."""
