WITH annual AS {latest_annual_rows}
SELECT * FROM {months_of_annual}
