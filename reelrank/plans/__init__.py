"""End-to-end jobs: serving the request log, publishing writes, the model life cycle."""
