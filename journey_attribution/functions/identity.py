"""Customer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_login(user_id: Column) -> Column:
    """A login id counts when it is neither NULL nor the empty string."""
    return user_id.isNotNull() & (user_id != "")


def customer_id(user_id: Column | str = "user_id", domain_userid: Column | str = "domain_userid") -> Column:
    """'u' + login id when signed in, else 'f' + cookie id (NULL without either).

    Plain ``concat`` keeps a NULL cookie NULL; nothing is trimmed or folded.
    """
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    d = F.col(domain_userid) if isinstance(domain_userid, str) else domain_userid
    return F.when(has_login(u), F.concat(F.lit("u"), u)).otherwise(F.concat(F.lit("f"), d))


def stitched_customer_id(user_id: Column, domain_userid: Column, mapped_key: Column,
                         mapped_user_id: Column) -> Column:
    """Customer key when a cookie-to-login mapping was joined in.

    The event's own login wins; then a matched mapping row's login (NULL
    stays NULL, '' gives 'u'); then the cookie.  ``mapped_key`` is the
    mapping's join key, NULL when no mapping row matched.
    """
    return (F.when(has_login(user_id), F.concat(F.lit("u"), user_id))
            .when(mapped_key.isNotNull(), F.concat(F.lit("u"), mapped_user_id))
            .otherwise(F.concat(F.lit("f"), domain_userid)))
