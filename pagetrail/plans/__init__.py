"""Jobs that read input, apply operators and write output, and the medallion pipeline that orchestrates them."""
