"""DataFrame -> DataFrame operators of the wide-to-long migration."""
