"""Port lookup tables used by the recon operators."""

from __future__ import annotations

# Probe family the scanner uses per TCP port; every other port is 'default'.
PROBE_FAMILIES = {
    80: "http", 8080: "http", 443: "https", 8443: "https", 21: "ftp", 22: "ssh", 25: "smtp", 587: "smtp",
    53: "dns", 110: "pop3", 995: "pop3", 143: "imap", 993: "imap", 123: "ntp", 161: "snmp", 389: "ldap",
    636: "ldap", 3306: "mysql", 5432: "postgresql", 6379: "redis", 27017: "mongodb", 1433: "mssql",
    3389: "rdp", 9200: "elasticsearch", 9300: "elasticsearch", 11211: "memcached",
}

# Fixed reply text per TCP port when the probe identifies the service without a banner.
DETECTED_TEXT = {
    53: "DNS Server detected on port 53",
    389: "LDAP Server detected on port 389",
    636: "LDAP Server detected on port 636",
    5432: "PostgreSQL Server detected on port 5432",
    27017: "MongoDB Server detected on port 27017",
    1433: "MSSQL Server detected on port 1433",
    3389: "RDP Server detected on port 3389",
    9200: "Elasticsearch REST API detected on port 9200",
    9300: "Elasticsearch Transport Protocol detected on port 9300",
}
# Reply text of ports whose probe may get no answer: (text, text when the reply is empty).
QUIET_TEXT = {
    123: ("NTP Server detected on port 123", "NTP Server detected on port 123 (no response)"),
    161: ("SNMP Server detected on port 161", "SNMP Server detected on port 161 (no response)"),
}
# Text used when these ports answered with an empty reply.
EMPTY_REPLY_TEXT = {
    6379: "Redis Server detected on port 6379",
    11211: "Memcached Server detected on port 11211",
}
# Ports whose reply is an HTTP response; the Server header is taken when present.
HTTP_PORTS = [80, 443, 8080, 8443]

# Registered TCP service names of common ports (IANA names as in the usual services file).
TCP_SERVICE_NAMES = {
    7: "echo", 9: "discard", 13: "daytime", 20: "ftp-data", 21: "ftp", 22: "ssh", 23: "telnet",
    25: "smtp", 37: "time", 43: "whois", 49: "tacacs", 53: "domain", 70: "gopher", 79: "finger",
    80: "http", 88: "kerberos", 102: "iso-tsap", 104: "acr-nema", 110: "pop3", 111: "sunrpc",
    113: "auth", 119: "nntp", 123: "ntp", 135: "epmap", 137: "netbios-ns", 138: "netbios-dgm",
    139: "netbios-ssn", 143: "imap2", 161: "snmp", 162: "snmp-trap", 163: "cmip-man", 179: "bgp",
    199: "smux", 389: "ldap", 427: "svrloc", 443: "https", 444: "snpp", 445: "microsoft-ds",
    464: "kpasswd", 465: "submissions", 487: "saft", 513: "login", 514: "shell", 515: "printer",
    538: "gdomap", 540: "uucp", 543: "klogin", 544: "kshell", 548: "afpovertcp", 554: "rtsp",
    563: "nntps", 587: "submission", 631: "ipp", 636: "ldaps", 646: "ldp", 655: "tinc",
    706: "silc", 749: "kerberos-adm", 853: "domain-s", 873: "rsync", 989: "ftps-data", 990: "ftps",
    992: "telnets", 993: "imaps", 995: "pop3s", 1080: "socks", 1194: "openvpn", 1433: "ms-sql-s",
    1434: "ms-sql-m", 1524: "ingreslock", 1645: "datametrics", 1646: "sa-msg-port", 1701: "l2f",
    1812: "radius", 1813: "radius-acct", 2049: "nfs", 2121: "iprop", 2375: "docker", 2376: "docker-s",
    3260: "iscsi-target", 3306: "mysql", 3389: "ms-wbt-server", 3690: "svn", 4369: "epmd",
    5060: "sip", 5061: "sip-tls", 5222: "xmpp-client", 5269: "xmpp-server", 5432: "postgresql",
    5672: "amqp", 5900: "rfb", 6000: "x11", 6379: "redis", 6667: "ircd", 8080: "http-alt",
    9418: "git", 11211: "memcache", 27017: "mongodb",
}
