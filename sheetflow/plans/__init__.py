"""The sales star (orders, customers, products) and the jobs built on it."""
