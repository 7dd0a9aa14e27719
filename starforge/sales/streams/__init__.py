"""Run the streaming jobs over the stored sales tables, stopping and restarting between input batches."""
