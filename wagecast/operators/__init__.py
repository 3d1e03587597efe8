"""DataFrame operators: stateless transforms, reports and fitted stages."""
