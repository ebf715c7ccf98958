"""DataFrame operators over observations, station files, requests and documents."""
