"""DataFrame → DataFrame operators for logs and change feeds, plus distributed
ranking and graph helpers."""
