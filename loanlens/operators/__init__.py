"""``DataFrame -> DataFrame`` building blocks. None of them collects fact
rows: the only driver-side reads are small, bounded statistics of lookup
tables used to choose a join strategy."""
