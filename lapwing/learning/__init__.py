"""Models trained on past races: lap times, pit stops, compounds, tyre profiles and strategy."""
