SELECT * FROM {annual_metrics} QUALIFY year = max(year) OVER ()
