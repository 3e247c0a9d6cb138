"""DataFrame operators of the route study: trips, routes, randomisation,
report histograms and likelihoods."""
