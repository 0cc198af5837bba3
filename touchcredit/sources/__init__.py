"""Reading, storing and merging the raw and staged tables."""
