"""Models trained on portfolio data: durations, lateness, costs, teams and forecasts."""
