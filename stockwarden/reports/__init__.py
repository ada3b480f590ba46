"""The business and monitoring views, and the datasets behind the two dashboards."""
