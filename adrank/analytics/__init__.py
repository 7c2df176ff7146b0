"""DataFrame transformations for log reports, ranking reports and alternative ranking methods."""
