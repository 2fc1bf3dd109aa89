"""DataFrame-to-DataFrame jobs: cleaning, profiling, reports, modelling and scoring."""
