"""Jobs that read one stored layer and write the next, and the pipelines that orchestrate them."""
