"""Business reports on revenue, customers and vehicle service history."""
