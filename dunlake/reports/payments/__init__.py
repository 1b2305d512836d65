"""Reports on payments and promises to pay."""
