SELECT * FROM hourly_dataset
