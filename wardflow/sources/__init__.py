"""Reading warehouse extracts and the keyed registry store."""
