"""DataFrame-to-DataFrame steps: listing rows, features, model, reports, loads, backtest."""
