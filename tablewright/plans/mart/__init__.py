"""Sales data mart that conforms the film and music source systems into one star schema."""
