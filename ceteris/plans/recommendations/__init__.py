"""Product recommendations based on order history."""
