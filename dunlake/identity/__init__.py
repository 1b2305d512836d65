"""Entity resolution for people registered under multiple customer IDs."""
