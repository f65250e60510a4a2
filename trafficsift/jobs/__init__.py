"""Jobs with side effects: publishing files, updating tables and reporting run results."""
