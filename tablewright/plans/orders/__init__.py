"""Order book reports on customers, employees, products and suppliers."""
