"""Models trained on warehouse data: role families, pay, role profiles and company peers."""
