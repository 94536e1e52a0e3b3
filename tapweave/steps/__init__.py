"""Individual steps of the link and preview jobs, exposed for inspection in isolation."""
