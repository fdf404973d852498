"""The matching pipeline, from shop settings to one tracking number per open item."""
