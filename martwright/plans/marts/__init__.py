"""Stage the customer, order and payment sources, and build the order fact table and the customer dimension."""
