"""Ad and category comparisons."""
