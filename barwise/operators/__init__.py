"""DataFrame-to-DataFrame operators: ticks, bars, calendar, indicators, signals, ledger, reports."""
