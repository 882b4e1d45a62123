"""The landing zone for small offices: many files, each with its own header and encoding."""
