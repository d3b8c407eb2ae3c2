"""Graph operators over pages and their click edges."""
