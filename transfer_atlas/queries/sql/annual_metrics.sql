WITH cells AS {first_figures}
SELECT * FROM {annual_of_cells}
