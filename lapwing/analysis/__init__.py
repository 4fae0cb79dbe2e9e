"""Downstream reports built on lap data: tyres, pace, pit stops, race order, seasons and teams."""
