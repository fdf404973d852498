"""Reports on the sender's logs: confirmations, failures and marketplace API health."""
