"""Pay reports. Unless a report says otherwise, pay is defined by :func:`hirelens.functions.pay.pay`."""
