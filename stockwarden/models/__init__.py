"""Models trained on curated data: demand, risk, segmentation, anomalies and new quality rules."""
