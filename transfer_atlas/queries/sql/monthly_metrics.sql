WITH annual AS {annual_metrics}
SELECT * FROM {months_of_annual}
