"""Models of rejection risk, merchant volume and merchant segments."""
