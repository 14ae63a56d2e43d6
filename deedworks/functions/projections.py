"""Convert projected cadastre coordinates to longitude and latitude on the GRS80 ellipsoid."""

from functools import partial

import numpy as np

# GRS80: equatorial radius in metres, and flattening.
_RADIUS = 6_378_137.0
_FLATTENING = 1 / 298.257222101
_ECCENTRICITY = np.sqrt(_FLATTENING * (2 - _FLATTENING))


def to_lon_lat(
    srid: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert projected points to longitude and latitude in degrees, using each point's SRID."""
    inverse_projections = {
        2154: _from_lambert93,
        32620: partial(_from_utm, zone=20, south=False),
        2972: partial(_from_utm, zone=22, south=False),
        2975: partial(_from_utm, zone=40, south=True),
    }
    longitude, isometric_lat = np.empty((2, len(x)))
    for epsg_code in np.unique(srid):
        mask = srid == epsg_code
        longitude[mask], isometric_lat[mask] = inverse_projections[epsg_code](
            x[mask], y[mask]
        )
    return (np.degrees(longitude) + 180) % 360 - 180, np.degrees(
        _from_isometric_latitude(isometric_lat)
    )


def _to_isometric_latitude(latitude: np.ndarray) -> np.ndarray:
    return np.arctanh(np.sin(latitude)) - _ECCENTRICITY * np.arctanh(
        _ECCENTRICITY * np.sin(latitude)
    )


def _from_isometric_latitude(isometric_lat: np.ndarray) -> np.ndarray:
    """Invert ``_to_isometric_latitude`` by fixed-point iteration; each step adds two digits of precision."""
    spherical_lat = isometric_lat
    for _ in range(6):
        spherical_lat = isometric_lat + _ECCENTRICITY * np.arctanh(
            _ECCENTRICITY * np.tanh(spherical_lat)
        )
    return np.arctan(np.sinh(spherical_lat))


def _from_lambert93(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert the Lambert-93 conformal conic projection, returning longitude and isometric latitude.

    The standard parallels are 44 N and 49 N, and the origin (3 E, 46.5 N) maps to (700000, 6600000).
    """
    parallels = np.radians([44.0, 49.0])
    radii = (
        _RADIUS
        * np.cos(parallels)
        / np.sqrt(1 - (_ECCENTRICITY * np.sin(parallels)) ** 2)
    )
    lower_lat, upper_lat = _to_isometric_latitude(parallels)
    cone_constant = np.log(radii[0] / radii[1]) / (upper_lat - lower_lat)
    rho_equator = radii[0] / cone_constant * np.exp(cone_constant * lower_lat)
    rho_origin = rho_equator * np.exp(
        -cone_constant * _to_isometric_latitude(np.radians(46.5))
    )
    dx, dy = x - 700_000, rho_origin - (y - 6_600_000)
    return (
        np.radians(3) + np.arctan2(dx, dy) / cone_constant,
        np.log(rho_equator / np.hypot(dx, dy)) / cone_constant,
    )


def _from_utm(
    x: np.ndarray, y: np.ndarray, zone: int, south: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Invert a UTM projection with the fourth-order Krueger series, returning longitude and isometric latitude."""
    n = _FLATTENING / (2 - _FLATTENING)
    coefficients = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    )
    scale = 0.9996 * _RADIUS / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    # Clip the easting so out-of-bounds points get finite coordinates instead of overflowing the series.
    zeta = (y - 10_000_000 * south) / scale + 1j * np.clip((x - 500_000) / scale, -3, 3)
    zeta_prime = zeta - sum(
        beta * np.sin(2 * order * zeta) for order, beta in enumerate(coefficients, 1)
    )
    sinh_eta = np.sinh(zeta_prime.imag)
    cos_xi = np.cos(zeta_prime.real)
    longitude = np.radians(6 * zone - 183) + np.arctan2(sinh_eta, cos_xi)
    return longitude, np.arcsinh(np.sin(zeta_prime.real) / np.hypot(sinh_eta, cos_xi))
