"""Analytics on curated inventory, orders and shipments that supplement the predefined views."""
