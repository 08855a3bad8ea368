"""DataFrame transformations. Operations that Spark already provides are not wrapped."""
