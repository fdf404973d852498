"""Predictive models trained on the orders, parcels and logs."""
