"""Geospatial processing: parcel geometry loading, sale geolocation, and adjacency and proximity searches."""
