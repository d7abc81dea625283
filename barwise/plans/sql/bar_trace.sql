-- with: daily_series, backtest
SELECT concat_ws(' ', 'Symbol', symbol, 'Time', strftime(ts, '%Y-%m-%d %H:%M:%S'),
  'Close', coalesce(printf('%.2f', close), 'null'), 'Fast', coalesce(printf('%.2f', ema_fast), 'null'),
  'Slow', coalesce(printf('%.2f', ema_slow), 'null'), 'Net', coalesce(CAST(net_cross AS VARCHAR), 'null')) AS message
FROM features_flagged
