"""Models trained on typed trips: tariffs, durations, tips, taxi behaviour and demand."""
